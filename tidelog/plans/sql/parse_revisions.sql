SELECT pos, rev, well_formed, generation,
       CASE WHEN well_formed AND contains(rev, '-') THEN rev[strpos(rev, '-') + 1:] END AS suffix
FROM pushes
