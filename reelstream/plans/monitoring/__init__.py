"""Monitoring: market polls, the sample store, dashboards and alerts."""
