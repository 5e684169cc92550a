"""Jobs: end-to-end runs over a tables folder or a store, each returning a DataFrame."""
