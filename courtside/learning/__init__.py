"""Machine learning models for career similarity, player archetypes, forecasts and news topics."""
