"""Input schemas, readers and the warehouse that jobs publish to."""
