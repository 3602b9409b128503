"""Sources and sinks: the landing feeds, the Bronze envelope store and the
Silver and Gold table writers."""
