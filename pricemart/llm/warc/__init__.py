"""Web archive (WARC 1.1) support: ``records`` implements the file format, ``source`` provides the
Spark data source, and ``pages`` archives crawled pages."""
