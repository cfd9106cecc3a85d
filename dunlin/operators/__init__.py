"""``DataFrame -> DataFrame`` building blocks of the collections jobs."""
