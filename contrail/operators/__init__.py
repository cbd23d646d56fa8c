"""``DataFrame -> DataFrame`` transforms over report tables."""
