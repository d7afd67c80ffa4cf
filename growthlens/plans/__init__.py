"""Query plans: lazy DataFrame-to-DataFrame functions over the typed tables."""
