translate(regexp_replace(hpid, '\A[\s\v\x85\pZ]+|[\s\v\x85\pZ]+\z', '', 'g'),
          'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
