"""Data quality checks for incoming data and the warehouse. They only report; repairs are in ``starloom.maintenance``."""
