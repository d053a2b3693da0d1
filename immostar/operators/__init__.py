"""Generic ``DataFrame -> DataFrame`` operators. They know no listing column
names: the listing jobs in ``immostar.plans`` pass those in."""
