"""DataFrame-to-DataFrame transformations that do not reference paths or write output."""
