"""Alert analytics: duration, rarity and spatial clustering."""
