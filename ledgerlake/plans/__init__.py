"""Jobs: reports over a folder of sheets, loads, publishing and the whole ELT run."""
