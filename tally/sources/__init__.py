"""Table loading, text readers and writers, and work folders."""
