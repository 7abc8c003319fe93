"""DataFrame operators: each takes and returns DataFrames and stays lazy,
except where a small side is materialised once to prove its size before
it is broadcast."""
