"""DataFrame operators: matches, form, features, ordinal helpers, metrics."""
