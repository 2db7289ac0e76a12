"""DataFrame operators: validation, counting, ranking, credentials, geolocation,
rules, lateness, gauges, alerts and exports."""
