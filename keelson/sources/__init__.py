"""Sources: message frames from tables, real files and local lists."""
