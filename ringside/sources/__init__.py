"""Raw table schemas, readers and writers, and the stage store."""
