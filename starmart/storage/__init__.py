"""Write outputs to any Hadoop file system, alongside previous results rather than in place."""
