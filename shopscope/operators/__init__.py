"""DataFrame operators: profiles, quantiles, ordering, features, sampling, metrics, models, HTML fields."""
