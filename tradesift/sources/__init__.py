"""Sources and sinks: input tables, the inbox and the committed table store."""
