"""Jobs that list, archive, audit and create feature table versions."""
