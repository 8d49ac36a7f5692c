"""Board jobs: snapshot caching, display data and line movement."""
