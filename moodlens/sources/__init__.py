"""Sources and sinks: tables, the post topic, JSON files and document exports."""
