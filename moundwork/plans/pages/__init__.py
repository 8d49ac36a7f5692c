"""Extract pitchers and odds from crawled betting pages, and diagnose extraction failures."""
