"""Column expressions shared by operators (key tests, names, labels) and the
size checks that guard broadcasts."""
