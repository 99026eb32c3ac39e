"""Writers for published tables, CSV exports and JSON documents."""
