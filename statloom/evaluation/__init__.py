"""Model evaluation, comparison, tuning and explanation. Every metric accepts ``by`` for per-group results."""
