"""``Column -> Column`` expressions that use only built-in functions and run in the JVM."""
