"""Feed sources and sinks: landed line tables, text files and CSV."""
