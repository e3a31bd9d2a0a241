"""Read-only reports on players, teams and news coverage."""
