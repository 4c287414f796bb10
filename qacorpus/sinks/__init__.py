"""Writers of one JSON file per document."""
