"""Small statistical models for planning: churn risk, volume, load duration and merchant segments."""
