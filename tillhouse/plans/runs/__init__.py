"""Jobs that manage run outputs: daily folders, metrics files and checkpoints."""
