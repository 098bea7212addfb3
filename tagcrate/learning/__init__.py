"""Models trained on the collection to predict missing tags and detect anomalies."""
