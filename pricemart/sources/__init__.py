"""Data sources and sinks: directories, CSV files, the price feed, databases and topics."""
