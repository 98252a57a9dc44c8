"""DataFrame operators: schema, sampling, features, learners, metrics, scoring,
forecasting and mining."""
