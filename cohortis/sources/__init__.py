"""Sources and sinks: the tracking log, tab-separated result files, JDBC and catalog tables."""
