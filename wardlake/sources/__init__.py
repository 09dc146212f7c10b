"""Raw input readers and the versioned tables that jobs write to."""
