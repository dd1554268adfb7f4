"""DataFrame -> DataFrame steps: cleaning, quantiles, ranks, profiles, models, evaluation and pricing."""
