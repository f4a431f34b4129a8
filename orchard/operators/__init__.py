"""DataFrame operators: relational building blocks, features, models, metrics, graphs."""
