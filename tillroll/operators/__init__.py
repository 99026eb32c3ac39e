"""DataFrame -> DataFrame transforms: staging, star schema, marts and analyses."""
