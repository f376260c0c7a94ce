"""Table loaders, text-format readers and writers."""
