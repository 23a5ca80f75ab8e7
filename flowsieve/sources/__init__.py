"""Reading and writing tables, CSV folders and raw export lines."""
