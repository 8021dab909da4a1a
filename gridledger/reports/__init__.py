"""Read-only reports over the raw tables for dashboards and planners."""
