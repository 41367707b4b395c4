"""``DataFrame -> DataFrame`` operators that persist nothing except scratch tables."""
