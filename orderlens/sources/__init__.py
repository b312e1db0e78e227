"""Sources and sinks: landed tables, CSV files, JSON Lines files and the message bus."""
