"""Run the CLI without installing the package: `python -m tagcrate [job | scrape] ...`.

This is also the entry point for `spark-submit`.
"""

from tagcrate.cli import main

if __name__ == "__main__":
    main()
