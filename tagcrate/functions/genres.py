"""Lookup for the numeric ID3v1 genre codes used by older files."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, regexp_substr, split

# Standard ID3v1 genre names, ordered by genre code starting at 0.
_NUMBERED_GENRES = (
    "Blues, Classic Rock, Country, Dance, Disco, Funk, Grunge, Hip-Hop, Jazz, Metal, "
    "New Age, Oldies, Other, Pop, R&B, Rap, Reggae, Rock, Techno, Industrial, "
    "Alternative, Ska, Death Metal, Pranks, Soundtrack, "
    "Euro-Techno, Ambient, Trip-Hop, Vocal, Jazz+Funk, "
    "Fusion, Trance, Classical, Instrumental, Acid, House, Game, Sound Clip, Gospel, Noise, "
    "Alt. Rock, Bass, Soul, Punk, Space, "
    "Meditative, Instrumental Pop, Instrumental Rock, Ethnic, Gothic, "
    "Darkwave, Techno-Industrial, Electronic, Pop-Folk, Eurodance, "
    "Dream, Southern Rock, Comedy, Cult, Gangsta Rap, "
    "Top 40, Christian Rap, Pop/Funk, Jungle, Native American, "
    "Cabaret, New Wave, Psychedelic, Rave, Showtunes, "
    "Trailer, Lo-Fi, Tribal, Acid Punk, Acid Jazz, Polka, Retro, Musical, Rock & Roll, Hard Rock"
)

_GENRE_NUMBER = r"\A[0-9]{1,2}\z|(?<=\A\()[0-9]{1,2}(?=\))"


def genre_name(text: Column | str) -> Column:
    """Map an ID3v1 genre code to its name, leaving any other text unchanged.

    For example, `17`, `(17)` and `(17)Garage` all map to `Rock`.
    """
    genre_code = regexp_substr(text, lit(_GENRE_NUMBER)).cast("int")
    return coalesce(get(split(lit(_NUMBERED_GENRES), ", "), genre_code), text)
