"""Reports on feeds, sessions and stored tables, implemented as DataFrame transformations."""
