-- An expression: the pattern of a cell that holds a number, which is its first group.
'^[[:space:]]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*\z'
