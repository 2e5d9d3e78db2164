SELECT author FROM names
