"""Sources and sinks: registry tables, typed CSV loads and the raw feed."""
