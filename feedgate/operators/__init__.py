"""DataFrame-to-DataFrame operators of the feed: gates, views, checks, loads and reports."""
