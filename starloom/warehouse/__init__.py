"""Star schema storage: tables, file layout and catalog registration."""
