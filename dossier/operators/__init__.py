"""DataFrame -> DataFrame transforms over landed feed lines."""
