"""Reports and analyses. Each public query is a function of (spark, root) returning a DataFrame."""
