"""Source table readers and atomic writes, so that an interrupted job leaves no partial results."""
