"""Shop event representations: CSV lines, topic messages, typed rows and windowed counts."""
