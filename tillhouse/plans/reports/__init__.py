"""KPIs, leaderboards and sales time series."""
