"""Jobs that build and maintain a warehouse: convert, sort, merge and refresh."""
