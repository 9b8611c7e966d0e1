"""Jobs that download awards per player and checkpoint their progress."""
