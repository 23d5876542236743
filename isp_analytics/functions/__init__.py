"""Column expressions, codes and labels shared by the operators."""
