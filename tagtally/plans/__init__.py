"""Named jobs over a folder of input tables, and the whole restartable keyword run."""
