"""Sources and sinks: tables, message logs, the lake, archives and serving stores."""
