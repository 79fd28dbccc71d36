"""Analytics beyond the published models: trends, concentration, the topic graph and sketch-based estimates."""
