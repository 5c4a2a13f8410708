"""Clean raw vendor rows into one valid row per site, with complete prices and dimensions."""
