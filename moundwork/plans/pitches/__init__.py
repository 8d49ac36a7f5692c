"""Upsert the pitch tracking feed and aggregate it by pitcher, game and season."""
